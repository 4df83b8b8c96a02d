"""Place embeddings: encoding, vector storage, similarity search and clustering."""
