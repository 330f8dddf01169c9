"""Named queries over a directory of stored tables, with reference SQL that defines their expected results."""
