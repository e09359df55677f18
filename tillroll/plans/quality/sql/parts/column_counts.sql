-- For every column: the rows, and its non-null, non-empty and distinct values.
[count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, '')), count(DISTINCT COLUMNS(*))]
