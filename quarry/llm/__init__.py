"""Preparation of text corpora for language-model training.

Every module holds one operator over DataFrames and a thin job function of
``(spark, data_dir)`` that applies it to a whole table:

    resharding      minimum-cost-flow transfers between old and new shards
    main_text       article text of web pages by wrapper induction per host
    licences        licence texts and notices by canonical digest
    toxicity        weighted clause grammar over learned insult stems
    line_dedup      removal of lines spread over many sites
    url_rules       URL verdicts from curated prefixes and mined token rules
    byte_bpe        byte-level BPE encoding and decoding
    simhash         near-duplicate classes of 64-bit fingerprints
    quality_rules   quality cutoffs with a guaranteed rate of false rejection
    decontaminate   benchmark passages inside documents
    token_files     token ids in compressed, checksummed binary files
    whitening       leading components of embeddings with unit variance
    filter_audit    overlaps of document filters in every order
"""
