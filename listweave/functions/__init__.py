"""Row-level expressions that use Spark's built-in functions and are safe under ANSI mode."""
