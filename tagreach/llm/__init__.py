"""Preparation of text corpora for language-model training.

Every module holds one operator on DataFrames; ``queries`` applies them to the
stored tables.  Nothing outside this subpackage depends on it.

    words          word hashes of Arrow text columns, shared by the operators
    tokens         exact token ids of whole texts through a stored vocabulary
    near_dedup     near-duplicate classes by consistent weighted sampling
    tool_calls     linked, ordered and validated tool calls of conversations
    exact_dedup    exact copies by deterministic block naming
    site_template  main text of web pages without the templates of their sites
    warc           metadata and plain-text records derived from web responses
    packing        power-of-two pieces of token sequences
    decontaminate  passages of evaluation sets found in the corpus
    toxicity       convolutional text classifier
    id_files       Huffman-coded files of token ids
    unit_dedup     repeated sentences and lines
    byte_dedup     runs of bytes that stand earlier in the corpus
    cross_tokens   tokens of two vocabularies that cover the same bytes
    collocations   phrases whose words stand together more often than apart
"""
