-- Friend list lines: the text before the first tab, then the non-empty tab fields in order.
SELECT line_id, string_split(line, chr(9))[1] AS node, list_filter(string_split(line, chr(9))[2:], lambda x: x <> '') AS neighbors FROM friend_lines
