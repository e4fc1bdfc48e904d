WITH nx AS (SELECT extract_id, lead(extract_id) OVER (ORDER BY as_of, extract_id) AS next_run, lead(as_of) OVER (ORDER BY as_of, extract_id) AS next_as_of FROM extract_runs) SELECT e.extract_id, e.ID, e.landed_at, nx.next_run FROM appointment_extract e JOIN nx USING (extract_id) WHERE nx.next_run IS NOT NULL AND e.landed_at >= nx.next_as_of
