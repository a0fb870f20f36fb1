"""Business rules as ordered data.

Every table here is data, not code: the operators take them as default
arguments, so a caller can pass other rules without touching the
expressions. Labels are Portuguese because they are part of the data
contract of the silver and gold layers and of every report.
"""

from __future__ import annotations

import re

# The nine states of the Legal Amazon; bronze keeps only these.
LEGAL_AMAZON_STATES = ("AC", "AM", "AP", "MA", "MT", "PA", "RO", "RR", "TO")

# State spellings tried, in this order, as whole words of the lower-cased
# jurisdiction text when it carries no "-XX" suffix. The first listed hit
# wins wherever it stands in the text, so "mato grosso" is found before
# "mato grosso do sul" and the preposition "para" reads as Pará.
STATE_NAMES = (
    ("acre", "AC"),
    ("alagoas", "AL"),
    ("amapá", "AP"),
    ("amapa", "AP"),
    ("amazonas", "AM"),
    ("bahia", "BA"),
    ("ceará", "CE"),
    ("ceara", "CE"),
    ("distrito federal", "DF"),
    ("espírito santo", "ES"),
    ("espirito santo", "ES"),
    ("goiás", "GO"),
    ("goias", "GO"),
    ("maranhão", "MA"),
    ("maranhao", "MA"),
    ("mato grosso", "MT"),
    ("mato grosso do sul", "MS"),
    ("minas gerais", "MG"),
    ("pará", "PA"),
    ("para", "PA"),
    ("paraíba", "PB"),
    ("paraiba", "PB"),
    ("paraná", "PR"),
    ("parana", "PR"),
    ("pernambuco", "PE"),
    ("piauí", "PI"),
    ("piaui", "PI"),
    ("rio de janeiro", "RJ"),
    ("rio grande do norte", "RN"),
    ("rio grande do sul", "RS"),
    ("rondônia", "RO"),
    ("rondonia", "RO"),
    ("roraima", "RR"),
    ("santa catarina", "SC"),
    ("são paulo", "SP"),
    ("sao paulo", "SP"),
    ("sergipe", "SE"),
    ("tocantins", "TO"),
)

# Label of a case whose subject text is missing.
SUBJECT_MISSING = "NÃO INFORMADO"
# Label when no subject rule matches.
SUBJECT_DEFAULT = "OUTROS TEMAS AMBIENTAIS"

# Specific-subject rules: (accent-sensitive substrings of the upper-cased
# subject, label). The first rule with any substring contained wins.
SUBJECT_RULES = (
    (("AUXÍLIO EMERGENCIAL", "ASSISTENCIAL", "SEGURO-DEFESO", "PREVIDENCIÁRIO", "SINDICAL"),
     "OUTROS (NÃO AMBIENTAL)"),
    (("RESERVA LEGAL", "ÁREA DE PRESERVAÇÃO PERMANENTE", "APP", "FLORA", "FLORESTAS", "MATA ATLÂNTICA"),
     "PROTEÇÃO DE VEGETAÇÃO (FLORA/APP)"),
    (("MINERAÇÃO", "RECURSOS MINERAIS", "MINERACAO"), "MINERAÇÃO"),
    (("TAXA DE FISCALIZAÇÃO AMBIENTAL", "TCFA"), "TRIBUTÁRIO (TCFA)"),
    (("MULTA", "SANÇÃO", "SANCOES", "INFRAÇÃO", "APREENSÃO", "INTERDIÇÃO", "EMBARGO"),
     "MULTA / INFRAÇÃO AMBIENTAL"),
    (("UNIDADE DE CONSERVAÇÃO",), "UNIDADE DE CONSERVAÇÃO"),
    (("FAUNA", "PESCA"), "FAUNA / PESCA"),
    (("PATRIMÔNIO CULTURAL", "HISTÓRICO"), "PATRIMÔNIO CULTURAL / HISTÓRICO"),
    (("DESAPROPRIAÇÃO", "DESAPROPRIACAO"), "DESAPROPRIAÇÃO"),
    (("POSSE", "ESBULHO", "TURBAÇÃO", "PROPRIEDADE", "REINTEGRAÇÃO"), "DISPUTA POSSESSÓRIA"),
    (("LICENÇA", "LICENCIMENTO"), "LICENCIAMENTO AMBIENTAL"),
    (("DANO AMBIENTAL", "POLUIÇÃO", "DEGRADAÇÃO", "HÍDRICOS", "AGROTÓXICOS"),
     "DANO / REPARAÇÃO AMBIENTAL"),
    (("DÍVIDA ATIVA",), "EXECUÇÃO DE DÍVIDA ATIVA"),
    (("NULIDADE DE ATO", "PROCESSO ADMINISTRATIVO"), "ADMINISTRATIVO (NULIDADE/RITO)"),
)

# Severity of a specific subject; every other label is BAIXA.
SEVERITY_HIGH = ("DANO / REPARAÇÃO AMBIENTAL", "DESAPROPRIAÇÃO")
SEVERITY_MEDIUM = ("EXECUÇÃO DE DÍVIDA ATIVA", "MULTA / INFRAÇÃO AMBIENTAL", "MINERAÇÃO")
SEVERITY_LOW = "BAIXA"

# Kind of financial risk of the three money-related subjects.
FINANCIAL_RISK = (
    ("TRIBUTÁRIO (TCFA)", "Risco Tributário"),
    ("EXECUÇÃO DE DÍVIDA ATIVA", "Risco Patrimonial"),
    ("MULTA / INFRAÇÃO AMBIENTAL", "Risco Operacional"),
)

# Status words that mark a case as closed (upper-cased substring test).
CLOSED_STATUS_WORDS = ("BAIXADO", "ARQUIVADO")

# Role and job-title noise removed, in this order, from a matched company
# name, whatever the case; the name is stripped after each removal. First go
# the marks of a side or role; then titles: a bare one with its hyphen, or one
# with the office that follows it, up to and with the next hyphen.
ROLE_MARKS = ("(IMPETRADO)", "[ATIVO]", "[PASSIVO]", "(REU)")
BARE_TITLE, OFFICE_TITLES = "CHEFE", ("SUPERINTENDENTE", "DIRETOR", "COORDENADOR")
PARTY_NOISE_PATTERNS = (
    *(re.escape(mark) for mark in ROLE_MARKS),
    BARE_TITLE + r"\s*-\s*",
    *(title + r"[^-]*-\s*" for title in OFFICE_TITLES),
)

# Canonical names of the federal bodies: the first entry contained in the
# upper-cased party name replaces the whole name.
ENTITY_ALIASES = (
    ("INSTITUTO BRASILEIRO DO MEIO AMBIENTE E DOS RECURSOS NATURAIS RENOVAVEIS", "IBAMA"),
    ("INSTITUTO BRASILEIRO DO MEIO AMBIENTE E DOS RECURSOS NATURAIS RENOVÁVEIS", "IBAMA"),
    ("INSTITUTO BRASILEIRO DO MEIO AMBIENTE E DE RECURSOS NATURAIS RENOVÁVEIS", "IBAMA"),
    ("INSTITUTO BRASILEIRO DE MEIO AMBIENTE E DOS RECURSOS NATURAIS RENOVAVEIS", "IBAMA"),
    ("IBAMA", "IBAMA"),
    ("INSTITUTO NACIONAL DE COLONIZAÇÃO E REFORMA AGRÁRIA", "INCRA"),
    ("INSTITUTO NACIONAL DE COLONIZACAO E REFORMA AGRARIA", "INCRA"),
    ("INCRA", "INCRA"),
    ("MINISTÉRIO PÚBLICO FEDERAL", "MPF"),
    ("MINISTERIO PUBLICO FEDERAL", "MPF"),
    ("MPF", "MPF"),
)

# Size classes of a company, first matching tier wins.
SIZE_PUBLIC = "SETOR PUBLICO"
SIZE_GIANT = "GIGANTE / MULTINACIONAL"
SIZE_LARGE = "GRANDE EMPRESA"
SIZE_MEDIUM = "MÉDIA EMPRESA"
SIZE_SMALL = "PME / PEQUENO NEGÓCIO"
SIZE_CLASSES = (SIZE_PUBLIC, SIZE_GIANT, SIZE_LARGE, SIZE_MEDIUM, SIZE_SMALL)
# Share-capital thresholds (strictly greater than) of the giant, large and
# medium tiers, in reais.
CAPITAL_GIANT = 50_000_000
CAPITAL_LARGE = 5_000_000
CAPITAL_MEDIUM = 1_000_000

# Activity sector by CNAE division (first two digits of the 7-digit code):
# (first division, last division, label), in division order. Divisions not
# covered give SECTOR_UNKNOWN.
SECTOR_RANGES = (
    (1, 3, "Agropecuária e Agricultura"),
    (5, 9, "Indústria Extrativa"),
    (10, 33, "Indústria de Transformação"),
    (35, 35, "Energia, Gás e Utilidades"),
    (36, 39, "Saneamento e Meio Ambiente"),
    (41, 43, "Construção Civil"),
    (45, 45, "Comércio Automotivo"),
    (46, 46, "Comércio Atacadista"),
    (47, 47, "Comércio Varejista"),
    (49, 52, "Transporte e Logística"),
    (53, 53, "Serviços Postais e Entrega"),
    (55, 55, "Hotéis e Alojamento"),
    (56, 56, "Restaurantes e Alimentação"),
    (58, 58, "Mídia e Edição"),
    (59, 59, "Produção Audiovisual e Música"),
    (60, 61, "Telecomunicações e rádio/TV"),
    (62, 62, "Tecnologia da Informação (TI)"),
    (63, 63, "Serviços de Informação e TI"),
    (64, 64, "Bancos e Serviços Financeiros"),
    (65, 65, "Seguros e Previdência"),
    (66, 66, "Serviços Financeiros Auxiliares"),
    (68, 68, "Mercado Imobiliário"),
    (69, 69, "Serviços Jurídicos e Contabilidade"),
    (70, 70, "Consultoria e Gestão Empresarial"),
    (71, 71, "Arquitetura e Engenharia"),
    (72, 72, "Pesquisa e Desenvolvimento"),
    (73, 73, "Publicidade e Pesquisa de Mercado"),
    (74, 74, "Design e Serviços Profissionais"),
    (75, 75, "Serviços Veterinários"),
    (77, 77, "Aluguel de Bens e Locação"),
    (78, 78, "Recursos Humanos e Seleção"),
    (79, 79, "Turismo e Agências de Viagem"),
    (80, 80, "Segurança e Investigação"),
    (81, 81, "Serviços para Edifícios e Paisagismo"),
    (82, 82, "Serviços de Escritório e Apoio Administrativo"),
    (84, 84, "Administração Pública e Defesa"),
    (85, 85, "Educação e Ensino"),
    (86, 86, "Saúde Humana e Hospitais"),
    (87, 87, "Assistência Social com Alojamento"),
    (88, 88, "Serviços Sociais e ONGs"),
    (90, 90, "Artes, Cultura e Entretenimento"),
    (91, 91, "Proteção Ambiental"),
    (92, 92, "Casas de Apostas e Jogos"),
    (93, 93, "Esportes e Lazer"),
    (94, 94, "Organizações Sociais e Sindicatos"),
    (95, 95, "Manutenção e Reparação de Bens"),
    (96, 96, "Serviços Pessoais (Beleza, Lavanderia, etc.)"),
    (97, 97, "Serviços Domésticos"),
    (99, 99, "Organizações Internacionais"),
)
SECTOR_UNKNOWN = "SETOR NÃO IDENTIFICADO"


def sector_by_division() -> dict[str, str]:
    """Expand SECTOR_RANGES to a two-digit division -> label mapping."""
    return {f"{d:02d}": label for lo, hi, label in SECTOR_RANGES for d in range(lo, hi + 1)}
