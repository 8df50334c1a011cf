"""Jobs built from operators: the load, the business reports and the analyses."""
