SELECT * FROM crew WHERE directors IS NOT NULL OR writers IS NOT NULL
