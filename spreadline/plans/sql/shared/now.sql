-- The clock of the read side.
TIMESTAMP '2025-03-12 23:00:00'
