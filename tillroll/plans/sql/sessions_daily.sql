-- Daily sessions per property from the live channel rollups (no session history is landed, so every
-- property's cutoff is 1900-01-01 and only dated rows after it count), summed over channels.
-- uses: traffic_channels_ingest
SELECT date, property_id, CAST(sum(sessions) AS BIGINT) AS sessions,
  CAST(sum(engaged_sessions) AS BIGINT) AS engaged_sessions, CAST(sum(new_users) AS BIGINT) AS new_users,
  'live' AS source
FROM traffic_channels_ingest
WHERE date > DATE '1900-01-01'
GROUP BY date, property_id
