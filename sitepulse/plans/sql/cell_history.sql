-- Every put with the write that ended it, if any.
SELECT seq, row_key, family, qualifier, value, written_at AS valid_from, next_seq, valid_to
FROM (
    SELECT *, lead(seq) OVER cell AS next_seq, lead(written_at) OVER cell AS valid_to
    FROM cell_mutations
    WINDOW cell AS (PARTITION BY row_key, family, qualifier ORDER BY seq)
)
WHERE op = 'put'
