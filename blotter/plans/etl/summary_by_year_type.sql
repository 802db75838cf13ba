SELECT * FROM $yearly_summary(incidents)
