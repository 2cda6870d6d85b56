"""Inputs and outputs: declared table schemas, text and CSV lines, protobuf records, TFRecord files."""
