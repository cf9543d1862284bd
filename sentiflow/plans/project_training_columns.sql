-- Label and text of every exported row.
SELECT target, text FROM corpus
