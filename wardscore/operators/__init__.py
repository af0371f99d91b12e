"""Generic ``DataFrame -> DataFrame`` operators, parameterized by column name and free of clinical logic."""
