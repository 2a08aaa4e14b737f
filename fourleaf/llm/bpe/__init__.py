"""Byte-level BPE encoding and decoding using a transducer of frequent corpus words. The entry point is `codec`."""
