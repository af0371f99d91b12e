"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators share three conventions:

* Input column names are passed as arguments. Document and conversation IDs are integers.
* When an operator adds columns to its input, they replace any existing columns of the same name
  (case-insensitive). All other columns pass through, and no column names are reserved.
* Empty input produces an empty result with the usual schema.
"""
