"""DataFrame-to-DataFrame building blocks: scoring, filters, quality reports,
features, classifiers, embeddings, sketches and distributed ordering."""
