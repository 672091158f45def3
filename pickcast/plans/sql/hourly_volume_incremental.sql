-- A refreshed training table equals the full rebuild.
{hourly_volume}
