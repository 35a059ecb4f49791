SELECT * FROM image_files WHERE regexp_matches(lower(path), '\.(jpg|jpeg|png)$')
