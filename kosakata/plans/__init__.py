"""Multi-step jobs with side outputs: the article corpus, the dictionary, the
vocabulary, the lexicon and graph load, and the maintenance refresh."""
