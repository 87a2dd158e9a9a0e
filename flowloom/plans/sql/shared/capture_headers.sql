SELECT file_path, source_file, cells AS names FROM $split_lines WHERE is_header
