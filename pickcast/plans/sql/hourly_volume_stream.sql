-- After every history row has streamed in, the table equals the full rebuild.
{hourly_volume}
