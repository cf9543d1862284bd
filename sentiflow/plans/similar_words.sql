-- Each word's five nearest other words by cosine similarity.
WITH v AS (SELECT word, vector, sqrt(list_dot_product(vector, vector)) AS norm FROM word_vectors),
s AS (SELECT a.word, b.word AS neighbor,
             CASE WHEN a.norm > 0 AND b.norm > 0
                  THEN list_dot_product(a.vector, b.vector) / (a.norm * b.norm) ELSE 0.0 END AS similarity
      FROM v a JOIN v b ON a.word <> b.word),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY similarity DESC, neighbor)::INTEGER AS rank FROM s)
SELECT word, neighbor, similarity, rank FROM r WHERE rank <= 5
