"""Library tests. Set ``TEST_DATA_DIR`` to the directory that holds the sample tables at three scale factors."""
