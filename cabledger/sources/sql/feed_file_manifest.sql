SELECT * FROM usable_files
