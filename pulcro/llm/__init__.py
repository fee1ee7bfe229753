"""Training-data preparation on Spark: deduplication, language
identification, quality scoring, token counting, source mixing and sequence
packing over tables of documents and embeddings."""
