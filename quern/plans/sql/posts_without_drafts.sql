-- Post lines whose file name does not contain _drafts.
SELECT line_id, file, line FROM post_lines WHERE file IS NULL OR strpos(file, '_drafts') = 0
