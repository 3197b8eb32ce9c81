"""Column expressions for string and numeric fields in the banking feeds. All use Spark built-ins with codegen."""
