-- The lines that the strict rules reject.
SELECT source_file, line_text, reason FROM strict_lines WHERE reason IS NOT NULL
