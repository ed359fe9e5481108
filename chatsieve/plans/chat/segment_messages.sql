WITH RECURSIVE $segmentation
SELECT line_id, uin, msgid, words FROM segmented_lines
