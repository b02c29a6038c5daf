"""Preparation of text corpora for training language models.

Operators (DataFrame in, DataFrame out):
  html_extraction   main text of web pages (conditional random field)
  decontamination   benchmark passages inside documents (winnowing)
  line_dedup        repeated three-line passages removed
  sharding          balanced shards by sampled splitters
  vector_search     exact top-k by inner product
  quality           document quality (regularised quadratic discriminant)
  near_duplicates   Jaccard similarity join with Bayesian pruning
  language_id       language by compressed size
  chat_format       conversation logs rendered for chat training
  source_mix        documents repeated or sampled to per-source targets
  passage_dedup     passages that earlier documents hold removed (suffix array)
  turn_repair       damaged conversations put right at the lowest cost
  token_alignment   token groups that two tokenizers share
``reports`` applies each to the tables of a folder. Nothing else in the
library imports this subpackage.
"""
