"""Operations of a training-data pipeline: counting and storing tokens, language
models, filters, decontamination, near-duplicates and corpus mixing."""
