"""Column expressions and schema checks shared by the operators."""
