"""Reweighting loops: minimax, bounded group error, bounded rates, equal error, sweeps."""
