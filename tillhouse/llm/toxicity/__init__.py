"""Toxic span detection with a linear-chain conditional random field (CRF).

``crf`` is the model, ``tagger`` fits it to labelled tokens and applies it to a corpus, and ``weak_labels``
derives token-level labels when only document-level labels are available.
"""
