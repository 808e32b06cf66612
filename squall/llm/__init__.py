"""Preparing text corpora for language-model training: operators over documents,
web pages, conversations and embeddings, and the jobs that apply them to whole tables."""
