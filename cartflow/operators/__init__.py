"""``DataFrame -> DataFrame`` operators.  They take and return frames and do
no I/O, so the same code runs on a table and inside a streaming batch."""
