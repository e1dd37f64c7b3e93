-- The rows of the latest re-sent files whose key the history lacks.
SELECT fact.* FROM latest_resends ANTI JOIN trips USING (code_trip)
