"""PCA whitening, which transforms embeddings into uncorrelated components with unit variance."""
