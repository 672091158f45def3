-- The order itself is tested apart.
{hourly_volume}
