"""Jobs that train word vectors and match messages to exemplars by cosine similarity."""
