"""Song lyrics: cleaning, term weights and word vectors."""
