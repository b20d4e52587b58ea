-- Every supply after all patches, with the number of patches applied.
SELECT * FROM ({current_supplies})
