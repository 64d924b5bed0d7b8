"""Format conversations with tool calls for training, using only Spark's built-in functions."""
