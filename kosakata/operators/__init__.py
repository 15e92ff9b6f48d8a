"""DataFrame operators: cleaning and tokens, corpus quality, vocabulary, page
extraction, enrichment, inference, graph, components, sentences, evaluation and reports."""
