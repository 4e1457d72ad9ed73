"""An exact self-join of documents by the Jaccard similarity of their word shingles."""
