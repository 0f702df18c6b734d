"""Preparation of text corpora for training: duplicate removal, filters, scores,
token counts, sharding and batch packing, each as a Spark job."""
