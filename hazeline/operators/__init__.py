"""Generic, feed-agnostic DataFrame operators. Columns and keys are passed as arguments."""
