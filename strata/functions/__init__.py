"""Column expressions: text folding, code mappings, date and amount repair, id normalisation."""
