"""Column expressions built only from native Spark functions, so they support code generation."""
