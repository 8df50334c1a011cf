"""Table operators: transforms, cleaners, quality checks and the distributed global lead."""
