"""Pack tokenized documents into fixed-length training sequences: `pieces` splits them, then `placement` packs them."""
