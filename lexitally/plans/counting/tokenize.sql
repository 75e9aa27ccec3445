-- Every token of every document.
SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word
FROM documents
