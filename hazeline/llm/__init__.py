"""Operators that turn a raw text corpus into training data for language models.

======================  ===================================================================
``html_extraction``     Main content extraction from web pages using site style trees
``language``            Language identification using naive Bayes over character n-grams
``toxicity``            Toxicity scoring using a string-kernel support vector machine
``exact_dedup``         Exact deduplication using two-pass Bloom filtering
``simhash``             Near-duplicate detection using a trie self-join of SimHash values
``search``              Exact top-k inner product search using a Voronoi join
``mixing``              Weighted source mixing into fixed-length blocks
``token_counts``        Token counting using rank-synchronous merging
``byte_bpe``            Byte-level BPE encoding and decoding using tree reduction
``token_files``         Binary token ID files with Elias-Fano document boundaries
======================  ===================================================================

``queries`` applies each operator to an input folder. The remaining modules are supporting utilities. Nothing
else in the library depends on this package.
"""
