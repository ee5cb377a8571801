"""Feature engineering: build the feature mart, one wide row per application, from the loan source tables."""
