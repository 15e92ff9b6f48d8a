"""Column expressions and small per-row helpers: text rules, label maps, word
lists, distributed row numbers, the HTML tree builder and code shipping."""
