SELECT source_file, line_no, line FROM incident_lines
