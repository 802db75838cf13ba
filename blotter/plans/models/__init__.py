"""Models trained on the incidents: prediction, forecasting, segmentation and anomaly detection."""
