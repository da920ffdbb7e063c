"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, null text is treated as an empty string, invalid UTF-8 is decoded as U+FFFD, duplicate
rows are processed independently, empty input produces empty output, and output columns overwrite input columns of the
same name. Long texts and URLs are never truncated and follow the same rules as short ones.
"""
