"""Structured Streaming jobs that keep editor tables current while exports and uploads arrive.

Every job reads new files from a landing folder with a file-stream source and a
checkpoint location (so a restarted job resumes where it stopped), and each
micro-batch writes its contribution with ``foreachBatch`` into a folder named by
the batch id. Rewriting a batch folder replaces it, so a batch replayed after a
failure changes nothing. The current tables are read by folding those folders
with associative, idempotent reductions (sums of partial aggregates, latest
snapshot per key), so the result does not depend on how arrivals were batched.
"""
