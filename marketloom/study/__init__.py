"""The customer study: RFM metrics, their distributions and cluster-based segmentation."""
