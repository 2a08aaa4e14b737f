"""Hard negative mining for contrastive training, using exact integer scores. The entry point is `mining`."""
