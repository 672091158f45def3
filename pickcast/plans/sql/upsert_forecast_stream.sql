-- After every incoming row has streamed in, the table equals the batch upsert.
{upsert_forecast}
