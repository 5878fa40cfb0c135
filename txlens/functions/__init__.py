"""Column expressions for labels, months, money, random sampling, logits, words and subword tokens."""
