SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ($lower_case_texts)
