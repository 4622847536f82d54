SELECT export_file, line_no, line FROM export_typed WHERE malformed
