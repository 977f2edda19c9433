"""Jobs: each takes a session and the folder holding the tables and returns a
DataFrame, built from the operators. ``status_jobs`` covers posts, word lists
and broker records; ``corpus_jobs`` the labelled corpora and binary-feature
classifiers; ``vector_jobs`` vectors, embeddings and their classifiers;
``sketch_jobs`` approximate monitoring; ``stream_jobs`` Structured Streaming.
The ``*_SQL`` constants state the deterministic results in plain SQL."""
